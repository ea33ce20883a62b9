"""Spend models: one boosted-tree model over all accounts and one trend model per series."""
