"""Jobs: read the metadata sources under a root folder and run operators."""
