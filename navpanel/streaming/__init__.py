"""Streaming loads: keep the holdings and prospectus tables current as files land."""
