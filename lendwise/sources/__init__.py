"""Sources and sinks: input tables, landing files, the warehouse and topics."""
