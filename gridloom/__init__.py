"""gridloom: Spark jobs for gridded weather and geoelectric-field archives.

The package turns reanalysis, forecast and geoelectric-field tables into coded
products, decodes PWW and B3D product archives, computes quality and climate
statistics, and audits product catalogs and download ledgers.  Every function
takes and returns Spark DataFrames so the work runs distributed.
"""

__all__ = ["session"]
