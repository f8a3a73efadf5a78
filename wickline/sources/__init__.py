"""Sources and sinks: input tables, output tables, CSV histories, the message topic and bulk files."""
