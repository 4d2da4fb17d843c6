"""Image classification: pixel packing, augmentation, training, learning curves and submissions."""
