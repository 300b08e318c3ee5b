"""Sources and sinks: landed tables, the message topic, result stores and the lake."""
