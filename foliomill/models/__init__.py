"""Customer lifecycle models.

Every pass over users or months runs as a Spark job. Only model parameters, such as a transition
matrix, a few coefficients or a set of trees, are collected to the driver.
"""
