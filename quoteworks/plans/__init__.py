"""Complete jobs: each reads a data folder and composes the operators.

Every job function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
Jobs that write (reports, split files, tables) put their output in a fresh
folder under the session's shared folder.
"""
