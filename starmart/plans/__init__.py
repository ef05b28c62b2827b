"""Reports, diagnostics and runnable jobs over the star schema."""
