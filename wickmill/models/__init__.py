"""Models fitted on minute data and stored bars."""
