"""Library test suite. Sample tables are read from the directory set in TEST_DATA_DIR."""
