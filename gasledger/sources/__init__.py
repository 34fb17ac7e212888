"""Data sources and sinks: input tables, the gas and generation feeds, archives and exports."""
