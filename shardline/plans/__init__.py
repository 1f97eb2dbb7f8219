"""Named jobs over a folder of landed tables: each takes (spark, base_dir) and returns a DataFrame."""
