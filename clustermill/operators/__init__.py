"""DataFrame operators: profiling and preparing a matrix, and the distributed building blocks of clustering."""
