"""Whole jobs over a folder of raw tables; each public function takes (spark, data_dir)."""
