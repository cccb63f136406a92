"""Sources and sinks: table loading, file discovery, workbook decoding and snapshot storage."""
