"""Database role and privilege grants, both direct and inherited through nested roles."""
