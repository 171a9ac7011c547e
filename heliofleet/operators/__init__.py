"""DataFrame-to-DataFrame analyses. Telemetry inputs have one row per series and timestamp, as returned by ``Fleet``."""
