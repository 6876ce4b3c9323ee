"""DataFrame-to-DataFrame operators of the traction jobs."""
