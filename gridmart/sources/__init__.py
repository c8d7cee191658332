"""Readers and writers: tables, archive listing, grid blocks, TSV, NetCDF."""
