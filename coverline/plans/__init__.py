"""Batch jobs. Each takes a session and a data folder and returns a DataFrame.

Jobs that publish something also take ``output``, the folder of a :class:`coverline.sources.store.Store`.
Without it they publish to a scratch folder that lasts as long as the application.
"""
