"""Sources and sinks: the source extract, the registry, and the stored layers."""
