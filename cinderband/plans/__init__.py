"""Jobs that compose operators over an input folder.

Each function taking ``(spark, folder)`` runs one analysis directly from the raw inputs.
"""
