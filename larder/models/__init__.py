"""Models trained on a release to impute its missing values and cross-check its stored values.

Every prediction is out-of-sample: it uses no training data from the food itself or from other foods with the
same code. Comparing predictions with stored values therefore measures held-out accuracy, and an incorrect
stored value cannot leak into its own prediction.
"""
