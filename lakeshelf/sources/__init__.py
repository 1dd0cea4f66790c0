"""Feed definitions, file readers and writers, and layered lake storage."""
