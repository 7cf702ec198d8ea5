"""Sources and sinks: raw change feeds, landed CSV lines and the layered table store."""
