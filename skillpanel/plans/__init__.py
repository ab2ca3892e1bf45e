"""Composite jobs: the panel pipeline and one entry function per job."""
