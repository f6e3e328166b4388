"""Jobs: each takes (spark, data_dir) and returns a lazy DataFrame over the warehouse tables."""
