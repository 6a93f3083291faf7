"""Jobs that read the monitoring tables from a folder and run one operator."""
