"""End-to-end batch jobs that read, transform and write: lake loads, lake
sync and the periodic model refresh."""
