"""Executor-side batch inference for a pretrained ONNX text classifier."""

import numpy as np


class OnnxClassifierSession:
    """A per-task ONNX inference session and tokenizer for a text classifier."""

    def __init__(
        self, model_path: str, tokenizer_path: str, max_tokens: int, batch_size: int
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(model_path, options)
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._window = max_tokens - self._tokenizer.num_special_tokens_to_add(False)
        self._batch_size = batch_size

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return one row of class probabilities per text.

        Long texts are split into windows, whose logits are pooled with a length-weighted average.
        """
        windows = [
            (text_index, ids)
            for text_index, text in enumerate(texts)
            for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        batches = (
            windows[start : start + self._batch_size]
            for start in range(0, len(windows), self._batch_size)
        )
        logits = np.concatenate(
            [self._logits([ids for _, ids in batch]) for batch in batches]
        )

        text_indices = np.array([text_index for text_index, _ in windows])
        lengths = np.array([max(len(ids), 1) for _, ids in windows])
        pooled = np.zeros((len(texts), logits.shape[1]))
        np.add.at(
            pooled,
            text_indices,
            logits
            * (lengths / np.bincount(text_indices, lengths)[text_indices])[:, None],
        )
        exp_logits = np.exp(pooled - pooled.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._window)
        first_window = self._tokenizer.post_process(encoding)
        return [window.ids for window in (first_window, *first_window.overflowing)]

    def _logits(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, dtype=np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        return self._network.run(
            None, {spec.name: inputs[spec.name] for spec in self._network.get_inputs()}
        )[0]
