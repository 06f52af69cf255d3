"""Layer compositions (bronze, silver) and runnable jobs over a data folder."""
