"""Jobs that stage sessions as chunks, samples and compact tables."""
