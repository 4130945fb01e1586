"""Models built on the ledger: payment behaviour, cash flow, segmentation and recommendations."""
