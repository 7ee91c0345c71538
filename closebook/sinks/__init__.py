"""Output sinks: monthly report folders, updatable tables and text exports."""
