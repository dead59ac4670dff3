"""Table-to-table sync: four load modes, positional conforming, constraint rejects, file transfer."""
