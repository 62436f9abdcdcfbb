"""NumPy kernels that run inside Spark tasks on blocks of rows of bounded size."""
