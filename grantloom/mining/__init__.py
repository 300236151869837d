"""Role mining: finding patterns in role assignments to simplify a role model."""
