"""Sources and sinks: raw extracts, JDBC, the lake's layer layout and views."""
