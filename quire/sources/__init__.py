"""Reading the archive tree, archive members and error logs."""
