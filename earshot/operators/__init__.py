"""DataFrame -> DataFrame operators of the listening pipeline."""
