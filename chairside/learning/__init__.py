"""Models for client return probability, no-shows, client value, client segmentation and weekly demand.

Each predictive model trains only on data before a cutoff date, so it can be backtested on later data.
"""
