"""Members: loading accepted applicants, lookups, masking and duplicate detection."""
