"""Runnable jobs: each takes (spark, root), reads the raw tables under
``root`` and returns its result DataFrame.  Jobs that must write tables write
them under the session's shared checkpoint folder (see ``tillroll.session``).
"""
