"""DataFrame operators of the holdings, prospectus and panel jobs."""
