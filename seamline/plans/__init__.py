"""DataFrame plans for the vehicle harmonization. Publishing is handled by ``seamline.jobs``."""
