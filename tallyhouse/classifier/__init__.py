"""Classifier that predicts a transaction's category from its description and amount.

The model is multinomial logistic regression on TF-IDF term weights and the standardised amount.

- `training`, `features` and `inputs` select rows and extract features with the DataFrame API.
- `model` is the fitted classifier; `evaluation` evaluates it and `filling` applies its predictions.
- `scoring` computes scores within a task, and `solver` fits the weights in passes over the data.
"""
