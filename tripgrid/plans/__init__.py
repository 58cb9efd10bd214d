"""Jobs that read the trip tables from a folder and run one report each."""
