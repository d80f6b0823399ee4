"""Writers: versioned report snapshots and per-group workbook export."""
