"""DataFrame -> DataFrame steps that the jobs compose with ``df.transform``."""
