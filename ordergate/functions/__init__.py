"""Row-level rules implemented as native Column expressions that run entirely in the JVM.

Building an expression takes several JVM calls per node, so large static expressions are cached.
"""
