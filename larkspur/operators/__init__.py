"""DataFrame -> DataFrame operators: retail popularity, geometry and k-center."""
