"""Gridded weather reanalysis on Spark: staging, gating, assembly, loading and analysis.

Jobs are plain DataFrame plans; ``gridmart.jobs`` wraps each as a function of
``(spark, data_dir)``.
"""

__version__ = "0.1.0"
