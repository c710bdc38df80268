"""Multi-stage pipelines in which each stage reads the committed output of the previous one."""
