"""Writers: snapshot tables, partition replacement, watermark appends."""
