"""Inputs and outputs: table loaders, record codecs and topic records."""
