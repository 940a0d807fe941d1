"""Model inference, and model training on posts and human ratings."""
