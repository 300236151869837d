"""Account ownership, identity resolution and management hierarchies."""
