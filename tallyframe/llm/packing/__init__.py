"""Packing documents into training sequences: ``sequences`` runs the job, ``bin_completion`` solves each group."""
