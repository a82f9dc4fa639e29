"""NumPy kernels that run inside Spark tasks on blocks of bounded size."""
