"""End-to-end jobs over a folder of landed tables (``movie_lines``, ``rating_lines``,
``user_vectors``, ``movie_vectors``, ``api_requests``, one Parquet dataset each)."""
