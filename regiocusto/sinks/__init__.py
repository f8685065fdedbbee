"""Writers for job outputs."""
