"""Sources and sinks: stored tables, XML dump lines and files, CSV, keyed stores."""
