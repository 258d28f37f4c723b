"""DataFrame-to-DataFrame transformations that do not read tables or publish output.

Unpartitioned windows are used only on data already reduced to one row per calendar day or to a fixed number
of rows. Per-account windows and collected lists are used only on data aggregated by day or month.
"""
