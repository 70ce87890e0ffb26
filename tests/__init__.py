import os

# The test matrices are small, so extra BLAS threads would only compete with Spark for cores.
os.environ.setdefault("OMP_NUM_THREADS", "1")
