"""Column expressions for images stored as row-major arrays of pixel intensities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard digit image: 28x28 pixels of one unsigned byte each.
DIGIT_ROWS = 28
DIGIT_COLS = 28
DIGIT_PIXELS = DIGIT_ROWS * DIGIT_COLS
MAX_PIXEL_VALUE = 255


def has_valid_pixels(pixels: str = "pixels") -> Column:
    """Check that the array is non-empty and all elements are in 0..255. Never returns null."""
    # ``array_contains`` returns null, not false, if the value is absent and the array has a null.
    # Unlike ``forall``, these three functions support whole-stage code generation.
    return F.expr(
        f"(array_min({pixels}) >= 0 AND array_max({pixels}) <= {MAX_PIXEL_VALUE}"
        f" AND NOT array_contains({pixels}, -1)) IS TRUE"
    )


def is_digit_image(pixels: str = "pixels") -> Column:
    """Check whether the array is a valid image of the standard size."""
    return (F.size(pixels) == DIGIT_PIXELS) & has_valid_pixels(pixels)


def pixel_validation_error(
    n_pixels: Column | int = DIGIT_PIXELS, pixels: str = "pixels"
) -> Column:
    """Return a validation error code, or null for a valid image of ``n_pixels`` pixels."""
    return (
        F.when(F.isnull(pixels), "no_pixels")
        .when(F.size(pixels) != n_pixels, "wrong_length")
        .when(~has_valid_pixels(pixels), "bad_pixel")
    )


def normalize(pixels: str = "pixels", divisor: float = MAX_PIXEL_VALUE) -> Column:
    """Divide every pixel by a constant, so each image is scaled independently of the others."""
    return F.transform(pixels, lambda pixel: pixel / float(divisor))


def to_matrix(
    pixels: str = "pixels", n_rows: str = "n_rows", n_cols: str = "n_cols"
) -> Column:
    """Reshape a flat pixel array into an array of image rows."""
    return F.expr(
        f"transform(sequence(0, {n_rows} - 1), r -> slice({pixels}, r * {n_cols} + 1, {n_cols}))"
    )


def to_record(image: str = "image") -> Column:
    """Flatten an image into the network's input format; the inverse of :func:`to_matrix`."""
    return F.flatten(image)
