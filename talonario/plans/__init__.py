"""The reports and updates. Each module holds DataFrame-level functions (tables in, report out)
and ``run_*`` jobs that read the tables of a folder with the standard parameters."""
