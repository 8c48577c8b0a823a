"""Item catalogue maintenance jobs for the sales team."""
