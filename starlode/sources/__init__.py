"""Data sources and sinks: explicit schemas, dataset readers, raw export parsing and job output writers."""
